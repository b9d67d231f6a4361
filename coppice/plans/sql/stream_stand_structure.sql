-- uses: live_stands
SELECT * EXCLUDE (wave) FROM live_stands WHERE wave = 3
