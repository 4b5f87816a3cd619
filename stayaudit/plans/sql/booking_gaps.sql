SELECT hotel_id, expedia_id, srch_ci, srch_co, date_diff_col FROM gaps
