replace(regexp_replace(lower(coalesce($value, '')),
    '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]',
    '', 'g'), '|', ' ')
