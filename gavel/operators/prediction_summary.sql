SELECT cutoff_day, count(*)::BIGINT AS n_rows, count(predicted_bids)::BIGINT AS n_predicted,
       avg(predicted_bids) AS mean_bids, min(predicted_bids) AS min_bids, max(predicted_bids) AS max_bids
FROM bid_forecasts GROUP BY cutoff_day
