-- uses: plot_diversity
SELECT * EXCLUDE (wave) FROM plot_diversity WHERE wave = 3
