-- Lenient import of every count line, stated in DuckDB SQL over views named after the tables.
-- Every stage runs on every line; errors accumulate; one sheet for the run.
WITH c AS (
  SELECT file_name, line_no, received_ts,
         CASE WHEN match_mode IS NULL OR match_mode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '' ELSE match_mode END AS m,
         CASE WHEN product_code IS NULL OR product_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '' ELSE product_code END AS pc,
         CASE WHEN variant_code IS NULL OR variant_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '' ELSE variant_code END AS vc,
         CASE WHEN external_code IS NULL OR external_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '' ELSE external_code END AS ec,
         CASE WHEN barcode IS NULL OR barcode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '' ELSE barcode END AS bc,
         CASE WHEN count_date IS NULL OR count_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '' ELSE count_date END AS cd,
         CASE WHEN company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              OR trim(company) = '' THEN NULL ELSE company END AS co,
         CASE WHEN location IS NULL OR location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              OR trim(location) = '' THEN NULL ELSE location END AS lo,
         CASE WHEN quantity IS NULL OR quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '' ELSE quantity END AS qt,
         CASE WHEN unit_cost IS NULL OR unit_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
              '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              OR trim(unit_cost) = '' THEN NULL ELSE unit_cost END AS uc
  FROM count_lines
),
k AS (
  SELECT c.*,
         try_cast(nullif(regexp_replace(pc, '[^0-9]', '', 'g'), '') AS BIGINT) AS pk,
         try_cast(nullif(regexp_replace(vc, '[^0-9]', '', 'g'), '') AS BIGINT) AS vk,
         try_cast(nullif(regexp_replace(ec, '[^0-9]', '', 'g'), '') AS BIGINT) AS ek,
         try_cast(nullif(regexp_replace(bc, '[^0-9]', '', 'g'), '') AS BIGINT) AS bk,
         try_cast(nullif(regexp_replace(co, '[^0-9]', '', 'g'), '') AS BIGINT) AS ck,
         try_cast(nullif(regexp_replace(lo, '[^0-9]', '', 'g'), '') AS BIGINT) AS lk,
         trim(replace(qt, ',', '.')) AS qt2,
         trim(replace(uc, ',', '.')) AS uc2
  FROM c
),
vkeys AS (SELECT DISTINCT product_id, variant_id FROM variants WHERE product_id IS NOT NULL AND variant_id IS NOT NULL),
ext AS (
  SELECT external_id, product_id, variant_id FROM (
    SELECT external_id, product_id, variant_id,
           row_number() OVER (PARTITION BY external_id ORDER BY product_id NULLS LAST, variant_id NULLS LAST) AS rn
    FROM variants WHERE external_id IS NOT NULL) WHERE rn = 1
),
bar AS (
  SELECT barcode, product_id, variant_id FROM (
    SELECT barcode, product_id, variant_id,
           row_number() OVER (PARTITION BY barcode ORDER BY prio, product_id NULLS LAST, variant_id NULLS LAST) AS rn
    FROM (SELECT barcode, product_id, variant_id, 0 AS prio FROM variants WHERE barcode IS NOT NULL
          UNION ALL
          SELECT barcode, product_id, variant_id, 1 AS prio FROM case_barcodes WHERE barcode IS NOT NULL))
  WHERE rn = 1
),
leg AS (
  SELECT legacy_code, product_id, variant_id FROM (
    SELECT legacy_code, new_product_id AS product_id, new_variant_id AS variant_id,
           row_number() OVER (PARTITION BY legacy_code ORDER BY new_product_id NULLS LAST, new_variant_id NULLS LAST) AS rn
    FROM legacy_products WHERE convert_flag = 'T' AND legacy_code IS NOT NULL) WHERE rn = 1
),
pol AS (
  SELECT product_id, variant_id, company_id, mc, lp, ic, rc FROM (
    SELECT product_id, variant_id, company_id,
           CAST(managerial_cost AS DECIMAL(31, 7)) AS mc, CAST(last_purchase_cost AS DECIMAL(31, 7)) AS lp,
           CAST(invoice_cost AS DECIMAL(31, 7)) AS ic, CAST(replacement_cost AS DECIMAL(31, 7)) AS rc,
           row_number() OVER (PARTITION BY product_id, variant_id, company_id
                              ORDER BY managerial_cost NULLS FIRST, last_purchase_cost NULLS FIRST,
                                       invoice_cost NULLS FIRST, replacement_cost NULLS FIRST) AS rn
    FROM price_policy) WHERE rn = 1
),
r AS (
  SELECT k.*,
         CASE k.m WHEN 'CPD' THEN vkeys.product_id WHEN 'CPE' THEN ext.product_id
                  WHEN 'CBA' THEN bar.product_id WHEN 'CCO' THEN leg.product_id END AS rp,
         CASE k.m WHEN 'CPD' THEN vkeys.variant_id WHEN 'CPE' THEN ext.variant_id
                  WHEN 'CBA' THEN bar.variant_id WHEN 'CCO' THEN leg.variant_id END AS rv,
         (SELECT max(company_id) FROM companies x WHERE x.company_id = k.ck) AS cid,
         (SELECT max(location_id) FROM locations l
           WHERE l.location_id = k.lk AND (coalesce(l.owner_company_id, 0) = 0 OR l.owner_company_id = k.ck)) AS lid,
         CASE WHEN regexp_full_match(qt2, '[+-]?[0-9]*\.?[0-9]+')
              THEN try_cast(rtrim(regexp_extract(qt2, '^[+-]?[0-9]*(\.[0-9]{0,3})?'), '.') AS DECIMAL(14, 3)) END AS q,
         CASE WHEN regexp_full_match(uc2, '[+-]?[0-9]*\.?[0-9]+')
              THEN try_cast(rtrim(regexp_extract(uc2, '^[+-]?[0-9]*(\.[0-9]{0,2})?'), '.') AS DECIMAL(14, 2)) END AS uc_num,
         CASE WHEN length(cd) = 10 AND regexp_full_match(replace(cd, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND year(try_strptime(replace(cd, '/', '-'), '%Y-%m-%d')) >= 1
              THEN CAST(try_strptime(replace(cd, '/', '-'), '%Y-%m-%d') AS DATE) END AS d
  FROM k
  LEFT JOIN vkeys ON k.m = 'CPD' AND vkeys.product_id = k.pk AND vkeys.variant_id = k.vk
  LEFT JOIN ext ON k.m = 'CPE' AND ext.external_id = k.ek
  LEFT JOIN bar ON k.m = 'CBA' AND bar.barcode = k.bk
  LEFT JOIN leg ON k.m = 'CCO' AND k.pc = k.vc AND leg.legacy_code = k.pc
),
f AS (
  SELECT r.*,
         (uc_num IS NULL OR uc_num <= 0) AND pol.product_id IS NOT NULL AS fill,
         coalesce(try_cast(regexp_extract(CAST(CASE WHEN pol.ic > 0 THEN pol.ic WHEN pol.lp > 0 THEN pol.lp
                                                    WHEN pol.rc > 0 THEN pol.rc WHEN pol.mc > 0 THEN pol.mc END
                                               AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?') AS DECIMAL(31, 2)), 1) AS repl
  FROM r LEFT JOIN pol ON pol.product_id = r.rp AND pol.variant_id = r.rv AND pol.company_id = r.cid
),
e AS (
  SELECT f.*,
         concat_ws('|', CASE WHEN rv IS NULL THEN 'Produto não localizado' END,
                        CASE WHEN cid IS NULL THEN 'Empresa não existe no sistema!' END,
                        CASE WHEN lid IS NULL THEN 'Local de estoque não existe no sistema para a empresa!' END,
                        CASE WHEN q IS NULL OR q < 0.001 THEN 'Quantidade Inválida!' END) AS piped,
         (CASE WHEN rv IS NULL THEN 1 ELSE 0 END + CASE WHEN cid IS NULL THEN 1 ELSE 0 END
          + CASE WHEN lid IS NULL THEN 1 ELSE 0 END + CASE WHEN q IS NULL OR q < 0.001 THEN 1 ELSE 0 END
          + CASE WHEN d IS NULL THEN 1 ELSE 0 END) AS failures
  FROM f
)
SELECT file_name, line_no, received_ts,
       CASE WHEN failures > 0 THEN 'Error' END AS status,
       CASE WHEN failures > 1 THEN ''
            WHEN failures = 1 THEN CASE WHEN rv IS NULL THEN 'atualizar_mapeamentos' WHEN cid IS NULL THEN 'ajusta_empresa'
                                        WHEN lid IS NULL THEN 'ajusta_local_estoque'
                                        WHEN q IS NULL OR q < 0.001 THEN 'ajusta_qtd' ELSE 'ajustar_datas' END END AS step_name,
       CASE WHEN d IS NULL THEN CASE WHEN piped <> '' THEN piped || ' Data inválida!' ELSE 'Data inválida!' END
            ELSE nullif(piped, '') END AS error_description,
       rp AS product_id, rv AS variant_id, cid AS company_id, lid AS location_id, d AS count_date,
       q AS quantity,
       try_cast(CASE WHEN fill THEN repl ELSE uc_num END AS DECIMAL(14, 2)) AS unit_cost,
       CASE WHEN m = 'CPD' THEN CASE WHEN rv IS NOT NULL THEN 'Mapeado via CPD - IDs diretos - Validação OK'
                                     ELSE 'Mapeado via CPD - IDs diretos - ERRO: IDs não encontrados' END
            WHEN rv IS NOT NULL AND m = 'CPE' THEN 'Mapeado via CPE - Prod: ' || ec
            WHEN rv IS NOT NULL AND m = 'CBA' THEN 'Mapeado via CBA - Cód.Barras: ' || bc
            WHEN rv IS NOT NULL AND m = 'CCO' THEN 'Mapeado via CCO - Prod: ' || pc || ', Deriv: ' || vc END AS mapping_note,
       CASE WHEN fill THEN 'Custo alterado para o custo do produto no sistema.' END AS cost_note,
       1 AS sheet_id,
       row_number() OVER (ORDER BY received_ts, file_name, line_no) AS seq_no
FROM e
