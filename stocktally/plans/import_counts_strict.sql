-- Strict import of every count line, stated in DuckDB SQL over views named after the tables.
-- A line leaves at the first failing stage; lines passing stages 1-5 get a sheet per
-- (company, location, day) and a line number over all of them.
WITH n AS (
  SELECT file_name, line_no, received_ts,
         nullif(nullif(upper(trim(match_mode)), ''), 'NULL') AS m,
         nullif(nullif(upper(trim(product_code)), ''), 'NULL') AS pc,
         nullif(nullif(upper(trim(variant_code)), ''), 'NULL') AS vc,
         nullif(nullif(upper(trim(external_code)), ''), 'NULL') AS ec,
         nullif(nullif(upper(trim(barcode)), ''), 'NULL') AS bc,
         nullif(nullif(upper(trim(count_date)), ''), 'NULL') AS cd,
         nullif(nullif(upper(trim(company)), ''), 'NULL') AS co,
         nullif(nullif(upper(trim(location)), ''), 'NULL') AS lo,
         nullif(nullif(upper(trim(lot)), ''), 'NULL') AS lt,
         nullif(nullif(upper(trim(quantity)), ''), 'NULL') AS qt,
         nullif(nullif(upper(trim(unit_cost)), ''), 'NULL') AS uc
  FROM count_lines
),
pairs AS (
  SELECT DISTINCT l.owner_company_id AS company_id, l.location_id
  FROM locations l JOIN companies c ON c.company_id = l.owner_company_id
  UNION
  SELECT DISTINCT c.company_id, l.location_id
  FROM locations l, companies c
  WHERE l.owner_company_id IS NULL AND c.company_id IS NOT NULL AND l.location_id IS NOT NULL
),
parsed AS (
  SELECT n.*,
         coalesce(regexp_full_match(co, '[0-9]+'), false) AS co_ok,
         coalesce(regexp_full_match(lo, '[0-9]+'), false) AS lo_ok,
         try_cast(rtrim(regexp_extract('0' || regexp_replace(coalesce(qt, ''), '[^0-9.-]', '', 'g'),
                                       '^[0-9]+(\.[0-9]{0,3})?'), '.') AS DECIMAL(38, 3)) AS q,
         try_cast(rtrim(regexp_extract('0' || regexp_replace(coalesce(uc, ''), '[^0-9.-]', '', 'g'),
                                       '^[0-9]+(\.[0-9]{0,6})?'), '.') AS DECIMAL(38, 6)) AS c,
         left(regexp_replace(cd, '[^0-9-]', '', 'g'), 10) AS d10
  FROM n
),
dated AS (
  SELECT p.*,
         CASE WHEN regexp_full_match(d10, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(d10, '%Y-%m-%d') IS NOT NULL
                   AND year(try_strptime(d10, '%Y-%m-%d')) >= 1
              THEN CAST(try_strptime(d10, '%Y-%m-%d') AS DATE) END AS d,
         (SELECT max(company_id) FROM companies k WHERE k.company_id = try_cast(p.co AS BIGINT)) AS cid
  FROM parsed p
),
located AS (
  SELECT x.*,
         (SELECT max(pr.location_id) FROM pairs pr
           WHERE pr.company_id = x.cid AND pr.location_id = try_cast(x.lo AS BIGINT)) AS lid
  FROM dated x
),
staged AS (
  SELECT l.*,
         concat_ws('|', CASE WHEN NOT co_ok THEN 'Dado em Empresa invalido' END,
                        CASE WHEN NOT lo_ok THEN 'Dado em Local_Estoque invalido' END) AS e1,
         concat_ws('|',
           CASE WHEN m IS NULL OR m NOT IN ('CPD', 'CPE', 'CBA', 'CCO') THEN 'Dado em Condicao invalido' END,
           CASE WHEN cid IS NULL THEN 'Dado em Empresa invalido' END,
           CASE WHEN c IS NULL OR c > 999999999.999999 THEN 'Dado em Custo_Unitario invalido' END,
           CASE WHEN q IS NULL OR q < 0.001 OR q > 999999999.999 THEN 'Dado em Quantidade invalido' END,
           CASE WHEN lid IS NULL THEN 'Dado em Local_Estoque invalido' END,
           CASE WHEN d IS NULL THEN 'Dado em Data_Balanco invalido' END,
           CASE WHEN lt IS NOT NULL THEN 'Rotina de importacao nao esta preparada para aceitar lotes' END) AS e2,
         CASE m
           WHEN 'CPD' THEN concat_ws('|',
             CASE WHEN NOT coalesce(regexp_full_match(pc, '[0-9]+'), false) THEN 'Dado em Codigo_Produto invalido' END,
             CASE WHEN NOT coalesce(regexp_full_match(vc, '[0-9]+'), false) THEN 'Dado em Codigo_Produto_Derivado invalido' END)
           WHEN 'CPE' THEN CASE WHEN NOT coalesce(regexp_full_match(ec, '[0-9]+'), false) THEN 'Dado em Codigo_Produto_Externo invalido' ELSE '' END
           WHEN 'CBA' THEN CASE WHEN NOT coalesce(regexp_full_match(bc, '[0-9]+'), false) THEN 'Dado em Codigo_Barras invalido' ELSE '' END
           WHEN 'CCO' THEN concat_ws('|',
             CASE WHEN pc IS NULL OR length(pc) > 100 THEN 'Dado em Codigo_Produto invalido' END,
             CASE WHEN vc IS NULL OR length(vc) > 100 THEN 'Dado em Codigo_Produto_Derivado invalido' END)
         END AS e3
  FROM located l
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
    SELECT x.legacy_code, x.new_product_id AS product_id, x.new_variant_id AS variant_id,
           row_number() OVER (PARTITION BY x.legacy_code ORDER BY x.new_product_id, x.new_variant_id) AS rn
    FROM legacy_products x JOIN vkeys v ON v.product_id = x.new_product_id AND v.variant_id = x.new_variant_id
    WHERE x.convert_flag = 'T') WHERE rn = 1
),
lotctl AS (
  SELECT product_id, variant_id, bool_or(coalesce(lot_flag = 'T', false)) AS lot_controlled
  FROM variants GROUP BY product_id, variant_id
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
resolved AS (
  SELECT s.*,
         (e1 = '' AND e2 = '' AND e3 = '') AS reached4,
         CASE s.m WHEN 'CPD' THEN vk.product_id WHEN 'CPE' THEN ext.product_id
                  WHEN 'CBA' THEN bar.product_id WHEN 'CCO' THEN leg.product_id END AS rp,
         CASE s.m WHEN 'CPD' THEN vk.variant_id WHEN 'CPE' THEN ext.variant_id
                  WHEN 'CBA' THEN bar.variant_id WHEN 'CCO' THEN leg.variant_id END AS rv
  FROM staged s
  LEFT JOIN vkeys vk ON s.m = 'CPD' AND vk.product_id = try_cast(s.pc AS BIGINT) AND vk.variant_id = try_cast(s.vc AS BIGINT)
  LEFT JOIN ext ON s.m = 'CPE' AND ext.external_id = try_cast(s.ec AS BIGINT)
  LEFT JOIN bar ON s.m = 'CBA' AND bar.barcode = try_cast(s.bc AS BIGINT)
  LEFT JOIN leg ON s.m = 'CCO' AND s.pc = s.vc AND leg.legacy_code = s.pc
),
costed AS (
  SELECT r.*,
         reached4 AND rv IS NOT NULL AS found,
         coalesce(lc.lot_controlled, false) AS lot_ctl,
         CASE WHEN c > 0 THEN c
              ELSE coalesce(try_cast(regexp_extract(CAST(CASE WHEN pol.mc > 0 THEN pol.mc WHEN pol.lp > 0 THEN pol.lp
                                                         WHEN pol.ic > 0 THEN pol.ic WHEN pol.rc > 0 THEN pol.rc END
                                                    AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,6})?') AS DECIMAL(38, 6)),
                            1) END AS cost_final,
         CASE WHEN c > 0 THEN NULL
              WHEN pol.product_id IS NOT NULL AND (pol.mc > 0 OR pol.lp > 0 OR pol.ic > 0 OR pol.rc > 0)
                THEN 'Produto sem custo, assumiu o custo do cadastro'
              ELSE 'Produto sem custo, assumiu R$ 1.00' END AS note
  FROM resolved r
  LEFT JOIN lotctl lc ON lc.product_id = r.rp AND lc.variant_id = r.rv
  LEFT JOIN pol ON pol.product_id = r.rp AND pol.variant_id = r.rv AND pol.company_id = r.cid
),
outcome AS (
  SELECT x.*, found AND NOT lot_ctl AS passed5,
         CASE WHEN found AND NOT lot_ctl THEN
           CASE WHEN lid NOT BETWEEN -2147483648 AND 2147483647 THEN 'location_id'
                WHEN cid NOT BETWEEN -2147483648 AND 2147483647 THEN 'company_id'
                WHEN rp NOT BETWEEN -2147483648 AND 2147483647 THEN 'product_id'
                WHEN rv NOT BETWEEN -2147483648 AND 2147483647 THEN 'variant_id'
                WHEN try_cast(q AS DECIMAL(12, 3)) IS NULL THEN 'quantity'
                WHEN try_cast(cost_final AS DECIMAL(15, 6)) IS NULL THEN 'unit_cost' END END AS fail6
  FROM costed x
),
numbered AS (
  SELECT o.*,
         CASE WHEN passed5 THEN dense_rank() OVER (PARTITION BY passed5 ORDER BY cid, lid, d) END AS sheet,
         CASE WHEN passed5 THEN row_number() OVER (PARTITION BY passed5
                                                   ORDER BY cid, lid, d, received_ts, file_name, line_no) END AS seq
  FROM outcome o
)
SELECT file_name, line_no, received_ts,
       CASE WHEN passed5 AND fail6 IS NULL THEN 'Success' ELSE 'Error' END AS status,
       CASE WHEN e1 <> '' THEN 'Data validator 1' WHEN e2 <> '' THEN 'Data validador 2'
            WHEN e3 <> '' THEN m || ' Data validator' WHEN NOT found THEN 'Filter produto'
            WHEN lot_ctl THEN 'Filter controla lote' ELSE 'Table output' END AS step_name,
       CASE WHEN e1 <> '' THEN e1 WHEN e2 <> '' THEN e2 WHEN e3 <> '' THEN e3
            WHEN NOT found THEN 'Produto não localizado'
            WHEN lot_ctl THEN 'Produto controla lote. Rotina de importacao nao esta preparada para aceitar lotes'
            WHEN fail6 IS NOT NULL THEN 'Valor nao cabe na coluna ' || fail6 END AS error_description,
       CASE WHEN reached4 THEN rp END AS product_id,
       CASE WHEN reached4 THEN rv END AS variant_id,
       CASE WHEN passed5 THEN cid END AS company_id,
       CASE WHEN passed5 THEN lid END AS location_id,
       CASE WHEN passed5 THEN d END AS count_date,
       CASE WHEN passed5 THEN try_cast(q AS DECIMAL(12, 3)) END AS quantity,
       CASE WHEN passed5 THEN try_cast(cost_final AS DECIMAL(15, 6)) END AS unit_cost,
       CASE WHEN found THEN note END AS cost_note,
       sheet AS sheet_id,
       seq AS seq_no
FROM numbered
