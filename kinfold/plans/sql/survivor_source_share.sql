WITH offers AS $competing_values
SELECT offer.attribute_name, offer.source_system, count(DISTINCT offer.golden_id) AS offered,
       count(DISTINCT offer.golden_id) FILTER (offer.place = 1) AS won, won / offered AS win_rate,
       count(DISTINCT rival.golden_id) AS stale_wins
FROM offers offer
LEFT JOIN offers rival
  ON rival.golden_id = if(offer.place = 1, offer.golden_id, NULL)
 AND rival.attribute_name = offer.attribute_name AND rival.source_system <> offer.source_system
 AND rival.attribute_value <> offer.attribute_value
 AND rival.source_updated_ts > offer.source_updated_ts
GROUP BY offer.attribute_name, offer.source_system
