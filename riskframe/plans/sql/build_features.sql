-- Cleaned feature row per adult (age >= 18) of the demographics module.
WITH demo AS (
  SELECT seqn, CASE WHEN isnan(ridageyr) THEN NULL ELSE ridageyr END AS age,
         CASE WHEN isnan(riagendr) THEN NULL ELSE riagendr END AS sex
  FROM p_demo WHERE seqn IS NOT NULL),
bmx AS (SELECT seqn, CASE WHEN isnan(bmxbmi) THEN NULL ELSE bmxbmi END AS bmi,
               CASE WHEN isnan(bmxwaist) THEN NULL ELSE bmxwaist END AS waist FROM p_bmx),
bio AS (SELECT seqn, CASE WHEN isnan(lbxsatsi) THEN NULL ELSE lbxsatsi END AS alt,
               CASE WHEN isnan(lbxsassi) THEN NULL ELSE lbxsassi END AS ast FROM p_biopro),
cbc AS (SELECT seqn, CASE WHEN isnan(lbxpltsi) THEN NULL ELSE lbxpltsi END AS plt FROM p_cbc),
hdl AS (SELECT seqn, CASE WHEN isnan(lbdhdd) THEN NULL ELSE lbdhdd END AS hdl FROM p_hdl),
tri AS (SELECT seqn, CASE WHEN isnan(lbxtr) THEN NULL ELSE lbxtr END AS tg FROM p_trigly),
glu AS (SELECT seqn, CASE WHEN isnan(lbxglu) THEN NULL ELSE lbxglu END AS glucose FROM p_glu),
alq AS (
  SELECT seqn,
    CASE WHEN a121 IS NULL OR isnan(a121) OR a121 IN (7, 9, 77, 99, 777, 999, 7777, 9999) THEN NULL
         WHEN abs(a121) < 1e-6 THEN 0.0 ELSE a121 END AS a121,
    CASE WHEN a130 IS NULL OR isnan(a130) OR a130 IN (7, 9, 77, 99, 777, 999, 7777, 9999) THEN NULL
         WHEN abs(a130) < 1e-6 THEN 0.0 ELSE a130 END AS a130
  FROM (SELECT seqn, alq121 AS a121, alq130 AS a130 FROM p_alq)),
paq AS (
  SELECT seqn,
    CASE WHEN pad680 IS NULL OR isnan(pad680) OR pad680 IN (7, 9, 77, 99, 777, 999, 7777, 9999) THEN NULL
         WHEN abs(pad680) < 1e-6 THEN 0.0 ELSE pad680 END AS sed
  FROM p_paq)
SELECT d.seqn::BIGINT AS seqn,
       d.age::DOUBLE AS age_years,
       CASE WHEN d.sex IN (1, 2) THEN d.sex END::DOUBLE AS sex_code,
       bmx.bmi::DOUBLE AS bmi,
       bmx.waist::DOUBLE AS waist_cm,
       bio.alt::DOUBLE AS alt_u_l,
       bio.ast::DOUBLE AS ast_u_l,
       CASE WHEN cbc.plt BETWEEN 50 AND 1000 THEN cbc.plt END::DOUBLE AS platelets_1000cells_ul,
       tri.tg::DOUBLE AS triglycerides_mg_dl,
       hdl.hdl::DOUBLE AS hdl_mg_dl,
       glu.glucose::DOUBLE AS fasting_glucose_mg_dl,
       CASE WHEN (CASE WHEN alq.a121 = 0 THEN 0.0 ELSE alq.a130 END) BETWEEN 0 AND 15
            THEN (CASE WHEN alq.a121 = 0 THEN 0.0 ELSE alq.a130 END) END::DOUBLE AS alcohol_drinks_per_day,
       CASE WHEN paq.sed BETWEEN 0 AND 1440 THEN paq.sed END::DOUBLE AS sedentary_min_per_day
FROM demo d
LEFT JOIN bmx ON bmx.seqn = d.seqn
LEFT JOIN bio ON bio.seqn = d.seqn
LEFT JOIN cbc ON cbc.seqn = d.seqn
LEFT JOIN hdl ON hdl.seqn = d.seqn
LEFT JOIN tri ON tri.seqn = d.seqn
LEFT JOIN glu ON glu.seqn = d.seqn
LEFT JOIN alq ON alq.seqn = d.seqn
LEFT JOIN paq ON paq.seqn = d.seqn
WHERE d.age >= 18
