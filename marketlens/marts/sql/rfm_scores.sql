-- uses: rfm_at_dates
SELECT * EXCLUDE (days_back, rfm_segment) FROM rfm_at_dates WHERE days_back = 0
