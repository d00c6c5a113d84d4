SELECT *, admissions * (1 - 0.43::DOUBLE) AS discounted FROM result_of(monthly_admissions)
