CASE WHEN regexp_full_match($value,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
      AND NOT starts_with($value, '0000')
     THEN try_cast(regexp_replace($value, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - CASE WHEN regexp_matches($value, '[+-]\d\d:\d\d$')
                 THEN to_minutes((try_cast($value[-5:-4] AS INT) * 60 + try_cast($value[-2:] AS INT))
                                 * CASE $value[-6] WHEN '-' THEN -1 ELSE 1 END)
                 ELSE INTERVAL 0 MINUTE END
END
