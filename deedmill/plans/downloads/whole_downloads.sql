-- The responses that carry a PDF from its first byte to its end marker.
SELECT *
FROM pdf_responses
WHERE status = 200
  AND starts_with(hex(content), hex('%PDF-'))
  AND regexp_matches(hex(content), hex('%%EOF') || '(20|09|0A|0B|0C|0D)*$')
