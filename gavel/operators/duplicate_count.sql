SELECT count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT auction_id, plate, lot_id, cutoff_day FROM bid_forecasts))::BIGINT AS keys,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT auction_id, plate, lot_id, cutoff_day FROM bid_forecasts)))::BIGINT AS duplicates
FROM bid_forecasts
