-- same as: csv_landing_extract
