-- The first dropdown that each saved search cannot select, and the search it repeats.
SELECT request_id,
       CASE WHEN NOT coalesce(regexp_full_match(search_year, '[0-9]{4}'), false) THEN 'bad_year'
            WHEN NOT EXISTS (FROM portal_villages v WHERE v.district = r.district)
                THEN 'unknown_district'
            WHEN NOT EXISTS (FROM portal_villages v
                             WHERE v.district = r.district AND v.taluka = r.taluka)
                THEN 'unknown_taluka'
            WHEN NOT EXISTS (FROM portal_villages v
                             WHERE v.district = r.district AND v.taluka = r.taluka
                               AND v.village = r.village)
                THEN 'unknown_village'
            ELSE 'ok' END AS verdict,
       nullif(min(request_id) OVER (PARTITION BY search_year, district, taluka, village, free_text),
              request_id) AS repeats_request
FROM search_requests r
