-- uses: cell_predictions
SELECT model_id, wave, exposure, deer, chain, draw, eta, eta_hu, expected FROM cell_predictions
