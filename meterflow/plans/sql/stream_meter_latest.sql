WITH rec AS (
    SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM reading_events
), txt AS (
    SELECT *, try(decode(msg_value)) AS text FROM rec
), docs AS (
    SELECT *, CASE WHEN json_valid(text) AND json_type(try(text::JSON)) = 'OBJECT' THEN try(text::JSON) END AS doc FROM txt
), decoded AS (
    SELECT topic, partition_no, msg_offset, msg_time, msg_key, msg_value, text, doc,
           CASE WHEN json_type(doc, '$.num_pce') = 'VARCHAR' THEN json_extract_string(doc, '$.num_pce') END AS num_pce,
           CASE WHEN json_type(doc, '$.arf_type_releve') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.arf_type_releve') AS DOUBLE) END AS arf_type_releve,
           CASE WHEN json_type(doc, '$.date_debut_consommation') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(doc, '$.date_debut_consommation'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                THEN try_strptime(json_extract_string(doc, '$.date_debut_consommation'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS date_debut_consommation,
           CASE WHEN json_type(doc, '$.date_fin_consommation') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(doc, '$.date_fin_consommation'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                THEN try_strptime(json_extract_string(doc, '$.date_fin_consommation'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS date_fin_consommation,
           CASE WHEN json_type(doc, '$.volume_brut') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.volume_brut') AS DOUBLE) END AS volume_brut,
           CASE WHEN json_type(doc, '$.volume_converti') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.volume_converti') AS DOUBLE) END AS volume_converti,
           CASE WHEN json_type(doc, '$.energie') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.energie') AS DOUBLE) END AS energie
    FROM docs
), candidates AS (
    SELECT num_pce, CAST(arf_type_releve AS VARCHAR) AS arf_type_releve, date_debut_consommation, date_fin_consommation,
           volume_brut, volume_converti, energie
    FROM decoded WHERE num_pce <> ''
    QUALIFY row_number() OVER (PARTITION BY num_pce ORDER BY date_debut_consommation DESC NULLS LAST, msg_time DESC,
                                                           partition_no DESC, msg_offset DESC) = 1
), merged AS (
    SELECT c.num_pce,
           t.num_pce IS NULL OR t.date_debut_consommation IS NULL
           OR (c.date_debut_consommation IS NOT NULL AND c.date_debut_consommation >= t.date_debut_consommation) AS take,
           c.arf_type_releve AS c_arf_type_releve, t.arf_type_releve AS t_arf_type_releve,
           c.date_debut_consommation AS c_date_debut_consommation, t.date_debut_consommation AS t_date_debut_consommation,
           c.date_fin_consommation AS c_date_fin_consommation, t.date_fin_consommation AS t_date_fin_consommation,
           c.volume_brut AS c_volume_brut, t.volume_brut AS t_volume_brut,
           c.volume_converti AS c_volume_converti, t.volume_converti AS t_volume_converti,
           c.energie AS c_energie, t.energie AS t_energie
    FROM candidates c LEFT JOIN meter_state t ON c.num_pce = t.num_pce
)
SELECT num_pce, CASE WHEN take THEN c_arf_type_releve ELSE t_arf_type_releve END AS arf_type_releve, CASE WHEN take THEN c_date_debut_consommation ELSE t_date_debut_consommation END AS date_debut_consommation, CASE WHEN take THEN c_date_fin_consommation ELSE t_date_fin_consommation END AS date_fin_consommation, CASE WHEN take THEN c_volume_brut ELSE t_volume_brut END AS volume_brut, CASE WHEN take THEN c_volume_converti ELSE t_volume_converti END AS volume_converti, CASE WHEN take THEN c_energie ELSE t_energie END AS energie
FROM merged
UNION ALL
SELECT * FROM meter_state WHERE num_pce NOT IN (SELECT num_pce FROM candidates)
