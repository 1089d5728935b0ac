SELECT unit, quote_id, (CASE WHEN regexp_full_match(trim(ndata1), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata1) AS DOUBLE) WHEN trim(ndata1) = '' THEN 0.0 END) AS one_off_opex, (CASE WHEN regexp_full_match(trim(ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata2) AS DOUBLE) WHEN trim(ndata2) = '' THEN 0.0 END) AS tot_capex, (CASE WHEN regexp_full_match(trim(ndata10), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata10) AS DOUBLE) WHEN trim(ndata10) = '' THEN 0.0 END) AS npv,
  (CASE WHEN regexp_full_match(trim(ndata11), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata11) AS DOUBLE) WHEN trim(ndata11) = '' THEN 0.0 END) AS gross_margin, (CASE WHEN regexp_full_match(trim(ndata12), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata12) AS DOUBLE) WHEN trim(ndata12) = '' THEN 0.0 END) AS non_recur_reve, (CASE WHEN regexp_full_match(trim(ndata17), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata17) AS DOUBLE) WHEN trim(ndata17) = '' THEN 0.0 END) AS tot_rec_reve,
  (CASE WHEN regexp_full_match(trim(vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(vdata5) AS DOUBLE) WHEN trim(vdata5) = '' THEN 0.0 END) AS tot_mon_recur_reve, (CASE WHEN regexp_full_match(trim(ndata13), '[+-]?[0-9]+') THEN TRY_CAST(trim(ndata13) AS INTEGER) END) AS contract_period, (CASE WHEN regexp_full_match(trim(vdata2), '[+-]?[0-9]+') THEN TRY_CAST(trim(vdata2) AS INTEGER) END) AS loa,
  vdata1 AS payback, vdata22 AS sub_loa_renewal
FROM quote_results
