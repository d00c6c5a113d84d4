SELECT * FROM result_of(clean_stays) WHERE custody_status = 'IN CUSTODY'
