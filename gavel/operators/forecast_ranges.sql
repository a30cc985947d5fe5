WITH cur AS (SELECT * FROM ({merge_forecasts}) WHERE cutoff_day = -2 AND isfinite(predicted_bids)),
peers AS (
    SELECT floor(c.predicted_bids) AS whole, coalesce(l.bids, 0) AS bids
    FROM cur c JOIN (SELECT DISTINCT lot_id, bids FROM lots) l USING (lot_id)
    WHERE c.auction_id < 1432
), reached AS (
    SELECT p.whole, p.bids, (SELECT count(*) FROM peers q WHERE q.whole = p.whole AND q.bids <= p.bids) AS n_not_above,
           (SELECT count(*) FROM peers q WHERE q.whole = p.whole) AS n_all
    FROM (SELECT DISTINCT whole, bids FROM peers) p
), ranges AS (
    SELECT whole, any_value(n_all) AS n_peers,
           min(bids) FILTER (n_not_above * 10 >= n_all) AS low, min(bids) FILTER (n_not_above * 10 >= n_all * 9) AS high
    FROM reached GROUP BY whole
)
SELECT f.plate, f.lot_id, f.predicted_bids, coalesce(r.n_peers, 0) AS n_peers, r.low, r.high
FROM ({merge_forecasts}) f
LEFT JOIN ranges r ON isfinite(f.predicted_bids) AND r.whole = floor(f.predicted_bids)
WHERE f.auction_id = 1432 AND f.cutoff_day = -2
