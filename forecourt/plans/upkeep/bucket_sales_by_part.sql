SELECT * FROM ${dealer_month_split}
