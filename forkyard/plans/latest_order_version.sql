SELECT lo._id AS order_id, lo.date AS order_ts, lo.final_status, lo.restaurant_id, lo.user_id,
       lo.cost, lo.update_ts, v.versions
FROM lo JOIN (SELECT _id, CAST(count(DISTINCT update_ts) AS INTEGER) AS versions FROM order_docs GROUP BY _id) v
  ON v._id = lo._id
