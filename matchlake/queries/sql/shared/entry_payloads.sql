-- Entries with their compact JSON text, in which emoji are escaped as UTF-16 surrogate pairs.
-- uses: entries
SELECT *, list_reduce(
    regexp_extract_all(entry, '[\x{10000}-\x{10FFFF}]'),
    lambda text, symbol: replace(text, symbol, printf(
        '\u%04X\u%04X', 55232 + unicode(symbol) // 1024, 56320 + unicode(symbol) % 1024)),
    entry::VARCHAR
) AS raw_payload
FROM entries
