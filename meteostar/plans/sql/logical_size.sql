SELECT count(*) AS n_rows,
    CAST(4 * count(*) + coalesce(sum(2 * (length(city_name)
        + length(regexp_replace(city_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')))), 0) AS BIGINT) AS logical_bytes
FROM loaded_cities
