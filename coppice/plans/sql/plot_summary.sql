-- uses: visit_metadata, bramble_cover, plot_indicator_richness, stand_structure
SELECT plot_diversity.*, day_of_year, dieback, bramble, awi_rich, awi_region,
       stem_count, mean_basal_area, sum_basal_area, tree_richness
FROM plot_diversity
JOIN bramble_cover USING (site_no, plot_no, wave)
JOIN plot_indicator_richness USING (site_no, plot_no, wave)
JOIN stand_structure USING (site_no, plot_no, wave)
LEFT JOIN visit_metadata USING (site_no, plot_no, wave)
LEFT JOIN site_register USING (site_no)
