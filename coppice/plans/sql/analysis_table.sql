-- uses: joint_cohort, bramble_cover, regeneration_flags, climate_covariates
SELECT site_no, plot_no, wave, exposure, ash, deer_rank, yday, species_rich, forb_cover, grass_cover, bramble,
       regen, ash_regen, winter_rainfall, summer_rainfall, winter_tasmin, summer_tasmax
FROM joint_cohort
JOIN plot_diversity USING (site_no, plot_no, wave)
JOIN bramble_cover USING (site_no, plot_no, wave)
JOIN regeneration_flags USING (site_no, plot_no, wave)
JOIN climate_covariates USING (site_no, wave)
