-- uses: standing_predictions
SELECT * FROM standing_predictions QUALIFY snapshot_date = max(snapshot_date) OVER ()
