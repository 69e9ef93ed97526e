-- Current file per glottocode: latest modified_at, then greatest path, then greatest body.
SELECT glottocode, path, modified_at, body
FROM (
  SELECT string_split(path, '/')[-2] AS glottocode, path, modified_at, body,
         row_number() OVER (PARTITION BY string_split(path, '/')[-2]
                            ORDER BY modified_at DESC, path DESC, body DESC) AS rn
  FROM languoid_files
) WHERE rn = 1
