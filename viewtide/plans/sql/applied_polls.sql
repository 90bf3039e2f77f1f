SELECT poll_id FROM poll_markers EXCEPT SELECT poll_id FROM ({{validate_responses}}) WHERE fatal
