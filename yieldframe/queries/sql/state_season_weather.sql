-- uses: state_climate_wide
SELECT state, year, (t_jul + t_aug) / 2 AS temp_ja, (p_jul + p_aug) / 2 AS prec_ja,
       prec_ja * prec_ja AS prec_ja_sq, p_jun AS prec_jun
FROM state_climate_wide
WHERE t_jul IS NOT NULL AND p_jul IS NOT NULL
