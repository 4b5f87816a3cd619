SELECT hotel_id, id AS expedia_id, srch_ci, srch_co,
       CASE WHEN _ci IS NULL THEN 'checkin_unreadable'
            WHEN _pos = 1 THEN 'first_at_hotel'
            ELSE 'previous_unreadable' END AS reason
FROM ordered
WHERE _ci IS NULL OR _prev_date IS NULL
