CASE WHEN regexp_full_match($value, ' *[+-]?\d{1,18}(\.0+)? *')
     THEN CAST(trim(split_part($value, '.', 1)) AS BIGINT) END
