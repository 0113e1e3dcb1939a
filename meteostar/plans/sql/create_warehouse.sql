SELECT * FROM (VALUES ('stg', 'stg_weather', true), ('dw', 'dim_city', true), ('dw', 'dim_calendar', true),
                      ('dw', 'fact_weather', true), ('log', 'audit_log', true)) AS t(schema_name, table_name, "exists")
