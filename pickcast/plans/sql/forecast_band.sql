SELECT * FROM bands WHERE work_date BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'
