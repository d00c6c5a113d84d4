SELECT * FROM result_of(clean_stays)
