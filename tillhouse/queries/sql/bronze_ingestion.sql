WITH {shared/bronze}
SELECT * FROM bronze
