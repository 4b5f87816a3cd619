-- Days since the previous check-in at the same hotel.
SELECT hotel_id, id AS expedia_id, srch_ci, srch_co, _ci, _pos,
       CAST(_ci - _prev_date AS INTEGER) AS date_diff_col
FROM ordered
