-- The visits with both an exposure and a deer risk.
-- uses: exposure_cohort, deer_ratings
SELECT site_no, plot_no, wave, exposure, ash, deer, deer_rank, yday
FROM exposure_cohort
JOIN deer_ratings USING (site_no)
