SELECT log_id,
    CASE WHEN url IS NULL OR url = '' THEN NULL
         ELSE regexp_replace(url, '([?&]appid=)[^&#]*', '\1***', 'g') END AS url_masked
FROM audit_entries
WHERE regexp_matches(url, '[?&]appid=[^&#]+')
  AND len(list_filter(regexp_extract_all(url, '[?&]appid=([^&#]*)', 1), lambda v: v <> '' AND v <> '***')) > 0
