coalesce(NOT regexp_full_match($value, ' *[+-]?\d{1,18} *'), false)
