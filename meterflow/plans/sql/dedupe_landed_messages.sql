SELECT DISTINCT ON (topic, partition_no, msg_offset)
       msg_key, msg_value, topic, partition_no, msg_offset, msg_time, msg_time_type
FROM reading_events
