SELECT * FROM dim_promotion
