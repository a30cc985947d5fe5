WITH listed AS (SELECT DISTINCT auction_id, plate FROM lots WHERE plate IS NOT NULL),
best AS (SELECT auction_id, plate, max(projection) AS projection FROM projections WHERE plate IS NOT NULL GROUP BY auction_id, plate)
SELECT b.auction_id, b.plate, l.plate AS lot_plate, b.projection,
       EXISTS (FROM best o WHERE o.auction_id = l.auction_id AND o.plate = l.plate AND o.projection IS NOT NULL) AS has_own
FROM best b JOIN listed l
  ON b.auction_id = l.auction_id
 AND regexp_replace(b.plate, '[ -]', '', 'g') <> ''
 AND translate(regexp_replace(b.plate, '[ -]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(regexp_replace(l.plate, '[ -]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE NOT EXISTS (FROM listed x WHERE x.auction_id = b.auction_id AND x.plate = b.plate)
