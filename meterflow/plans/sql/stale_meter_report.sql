WITH starts AS (
    SELECT num_pce,
           CAST(coalesce(try_strptime(date_debut_consommation, '%d/%m/%Y %H:%M'),
                         try_strptime(date_debut_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP) AS DATE) AS day
    FROM meter_readings
), newest AS (
    SELECT max(day) AS day FROM starts
), seen AS (
    SELECT DISTINCT num_pce FROM starts WHERE num_pce IS NOT NULL
)
SELECT t.num_pce, t.date_debut_consommation AS last_start,
       datediff('day', CAST(t.date_debut_consommation AS DATE), (SELECT day FROM newest)) AS days_behind,
       s.num_pce IS NOT NULL AS in_export,
       coalesce(datediff('day', CAST(t.date_debut_consommation AS DATE), (SELECT day FROM newest)) > 35, true) AS stale
FROM meter_state t LEFT JOIN seen s ON t.num_pce = s.num_pce
