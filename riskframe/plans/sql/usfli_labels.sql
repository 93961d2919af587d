-- Fatty liver index inputs, score and label for participants in all four modules.
WITH j AS (
  SELECT d.seqn,
         CASE WHEN isnan(d.ridageyr) THEN NULL ELSE d.ridageyr END AS age,
         CASE WHEN isnan(d.ridreth3) THEN NULL ELSE d.ridreth3 END AS eth,
         CASE WHEN isnan(b.bmxwaist) THEN NULL ELSE b.bmxwaist END AS waist,
         CASE WHEN isnan(o.lbxsgtsi) THEN NULL ELSE o.lbxsgtsi END AS ggt,
         CASE WHEN isnan(g.lbxglu) THEN NULL ELSE g.lbxglu END AS glucose,
         6 * CASE WHEN isnan(g.lbxin) THEN NULL ELSE g.lbxin END AS insulin
  FROM p_demo d JOIN p_bmx b ON b.seqn = d.seqn JOIN p_biopro o ON o.seqn = d.seqn
  JOIN p_glu g ON g.seqn = d.seqn),
s AS (
  SELECT *, CASE WHEN eth = 1 THEN 1 ELSE 0 END AS mex, CASE WHEN eth = 4 THEN 1 ELSE 0 END AS blk,
         age IS NOT NULL AND waist > 0 AND ggt > 0 AND glucose > 0 AND insulin > 0 AS valid
  FROM j),
y AS (
  SELECT *, CASE WHEN valid THEN least(greatest(
      -0.8073 * blk + 0.3458 * mex + 0.0093 * age + 0.6151 * ln(ggt) + 0.0249 * waist
      + 1.1792 * ln(insulin) + 0.8242 * ln(glucose) - 14.7812, -50), 50) END AS yv
  FROM s)
SELECT seqn::BIGINT AS seqn, age::DOUBLE AS age_years, eth::DOUBLE AS ridreth,
       mex::INTEGER AS mexican_american, blk::INTEGER AS non_hisp_black,
       waist::DOUBLE AS waist_cm, ggt::DOUBLE AS ggt_u_l, glucose::DOUBLE AS fasting_glucose_mg_dl,
       insulin::DOUBLE AS fasting_insulin_pmol_l,
       (100 * exp(yv) / (1 + exp(yv)))::DOUBLE AS usfli_score,
       CASE WHEN yv IS NULL THEN NULL WHEN 100 * exp(yv) / (1 + exp(yv)) >= 30 THEN 1 ELSE 0 END::INTEGER
         AS masld_usfli_label
FROM y
