-- Attempts, failures, bytes and latency per host and day.
SELECT if(contains(url, '://'), lower(regexp_extract(url, '://([^/?#]*)', 1)), NULL) AS host,
       fetched_at::DATE AS fetch_date,
       count(*) AS attempts,
       count(DISTINCT url) AS url_count,
       count(*) - count(status) AS timeouts,
       count(*) FILTER (status <> 200) AS http_errors,
       count(*) FILTER (status = 200 AND NOT starts_with(coalesce(hex(content), ''), hex('%PDF-')))
           AS false_successes,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 95 + 99) // 100]
           AS p95_ms
FROM pdf_responses
GROUP BY host, fetch_date
