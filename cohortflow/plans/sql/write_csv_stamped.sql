SELECT * FROM result_of(outflows)
