WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY estacion, magnitud, ano, mes, dia ORDER BY snapshot ASC, h01 ASC NULLS FIRST, h02 ASC NULLS FIRST, h03 ASC NULLS FIRST, h04 ASC NULLS FIRST, h05 ASC NULLS FIRST, h06 ASC NULLS FIRST, h07 ASC NULLS FIRST, h08 ASC NULLS FIRST, h09 ASC NULLS FIRST, h10 ASC NULLS FIRST, h11 ASC NULLS FIRST, h12 ASC NULLS FIRST, h13 ASC NULLS FIRST, h14 ASC NULLS FIRST, h15 ASC NULLS FIRST, h16 ASC NULLS FIRST, h17 ASC NULLS FIRST, h18 ASC NULLS FIRST, h19 ASC NULLS FIRST, h20 ASC NULLS FIRST, h21 ASC NULLS FIRST, h22 ASC NULLS FIRST, h23 ASC NULLS FIRST, h24 ASC NULLS FIRST, v01 ASC NULLS FIRST, v02 ASC NULLS FIRST, v03 ASC NULLS FIRST, v04 ASC NULLS FIRST, v05 ASC NULLS FIRST, v06 ASC NULLS FIRST, v07 ASC NULLS FIRST, v08 ASC NULLS FIRST, v09 ASC NULLS FIRST, v10 ASC NULLS FIRST, v11 ASC NULLS FIRST, v12 ASC NULLS FIRST, v13 ASC NULLS FIRST, v14 ASC NULLS FIRST, v15 ASC NULLS FIRST, v16 ASC NULLS FIRST, v17 ASC NULLS FIRST, v18 ASC NULLS FIRST, v19 ASC NULLS FIRST, v20 ASC NULLS FIRST, v21 ASC NULLS FIRST, v22 ASC NULLS FIRST, v23 ASC NULLS FIRST, v24 ASC NULLS FIRST, provincia ASC NULLS FIRST, municipio ASC NULLS FIRST, punto_muestreo ASC NULLS FIRST) AS first_rk,
         row_number() OVER (PARTITION BY estacion, magnitud, ano, mes, dia ORDER BY snapshot DESC, h01 ASC NULLS FIRST, h02 ASC NULLS FIRST, h03 ASC NULLS FIRST, h04 ASC NULLS FIRST, h05 ASC NULLS FIRST, h06 ASC NULLS FIRST, h07 ASC NULLS FIRST, h08 ASC NULLS FIRST, h09 ASC NULLS FIRST, h10 ASC NULLS FIRST, h11 ASC NULLS FIRST, h12 ASC NULLS FIRST, h13 ASC NULLS FIRST, h14 ASC NULLS FIRST, h15 ASC NULLS FIRST, h16 ASC NULLS FIRST, h17 ASC NULLS FIRST, h18 ASC NULLS FIRST, h19 ASC NULLS FIRST, h20 ASC NULLS FIRST, h21 ASC NULLS FIRST, h22 ASC NULLS FIRST, h23 ASC NULLS FIRST, h24 ASC NULLS FIRST, v01 ASC NULLS FIRST, v02 ASC NULLS FIRST, v03 ASC NULLS FIRST, v04 ASC NULLS FIRST, v05 ASC NULLS FIRST, v06 ASC NULLS FIRST, v07 ASC NULLS FIRST, v08 ASC NULLS FIRST, v09 ASC NULLS FIRST, v10 ASC NULLS FIRST, v11 ASC NULLS FIRST, v12 ASC NULLS FIRST, v13 ASC NULLS FIRST, v14 ASC NULLS FIRST, v15 ASC NULLS FIRST, v16 ASC NULLS FIRST, v17 ASC NULLS FIRST, v18 ASC NULLS FIRST, v19 ASC NULLS FIRST, v20 ASC NULLS FIRST, v21 ASC NULLS FIRST, v22 ASC NULLS FIRST, v23 ASC NULLS FIRST, v24 ASC NULLS FIRST, provincia ASC NULLS FIRST, municipio ASC NULLS FIRST, punto_muestreo ASC NULLS FIRST) AS last_rk,
         count(DISTINCT snapshot) OVER (PARTITION BY estacion, magnitud, ano, mes, dia) AS deliveries
  FROM air_measurements
), f AS (SELECT * FROM ranked WHERE first_rk = 1), c AS (SELECT * FROM ranked WHERE last_rk = 1),
hours AS (
  SELECT f.estacion, f.magnitud, f.ano, f.mes, f.dia, f.deliveries,
         list_extract([f.h01, f.h02, f.h03, f.h04, f.h05, f.h06, f.h07, f.h08, f.h09, f.h10, f.h11, f.h12, f.h13, f.h14, f.h15, f.h16, f.h17, f.h18, f.h19, f.h20, f.h21, f.h22, f.h23, f.h24], h.hora) AS fv,
         list_extract([f.v01, f.v02, f.v03, f.v04, f.v05, f.v06, f.v07, f.v08, f.v09, f.v10, f.v11, f.v12, f.v13, f.v14, f.v15, f.v16, f.v17, f.v18, f.v19, f.v20, f.v21, f.v22, f.v23, f.v24], h.hora) AS ff,
         list_extract([c.h01, c.h02, c.h03, c.h04, c.h05, c.h06, c.h07, c.h08, c.h09, c.h10, c.h11, c.h12, c.h13, c.h14, c.h15, c.h16, c.h17, c.h18, c.h19, c.h20, c.h21, c.h22, c.h23, c.h24], h.hora) AS cv,
         list_extract([c.v01, c.v02, c.v03, c.v04, c.v05, c.v06, c.v07, c.v08, c.v09, c.v10, c.v11, c.v12, c.v13, c.v14, c.v15, c.v16, c.v17, c.v18, c.v19, c.v20, c.v21, c.v22, c.v23, c.v24], h.hora) AS cf
  FROM f JOIN c USING (estacion, magnitud, ano, mes, dia) CROSS JOIN range(1, 25) h(hora)
), scored AS (
  SELECT *, coalesce(ff = 'V', false) OR coalesce(trim(fv, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '', false) AS filled,
         filled AND NOT (fv IS NOT DISTINCT FROM cv AND ff IS NOT DISTINCT FROM cf) AS changed,
         CASE WHEN ff = 'V' THEN CASE WHEN regexp_full_match(trim(fv, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(fv, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END END AS fnum,
         CASE WHEN cf = 'V' THEN CASE WHEN regexp_full_match(trim(cv, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(cv, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END END AS cnum
  FROM hours
), per_day AS (
  SELECT estacion, magnitud, ano, mes, dia, max(deliveries) AS n,
         count(*) FILTER (WHERE changed) AS changed_hours,
         sum(abs(cnum - fnum)) FILTER (WHERE fnum IS NOT NULL AND cnum IS NOT NULL AND fnum <> cnum) AS moved,
         count(*) FILTER (WHERE fnum IS NOT NULL AND cnum IS NOT NULL AND fnum <> cnum) AS n_moved
  FROM scored GROUP BY estacion, magnitud, ano, mes, dia
)
SELECT estacion, magnitud, CAST(count(*) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS redelivered_days,
       CAST(count(*) FILTER (WHERE changed_hours > 0) AS BIGINT) AS revised_days,
       CAST(sum(changed_hours) AS BIGINT) AS changed_hours,
       sum(moved) / sum(n_moved) AS mean_abs_change
FROM per_day GROUP BY estacion, magnitud
