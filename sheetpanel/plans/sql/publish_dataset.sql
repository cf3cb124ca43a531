SELECT * FROM {{harmonize_ages}}
