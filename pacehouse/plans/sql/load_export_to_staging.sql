SELECT * EXCLUDE (export_date) FROM ${good_records} WHERE export_date = DATE '2023-02-05'
