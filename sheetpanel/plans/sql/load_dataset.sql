SELECT *,
    list_position(['<1', '1-14', '15-44', '45-64', '65-74', '75-84', '85<'], age) AS age_level,
    list_position(['Men', 'Women'], gender) AS gender_level
FROM {{harmonize_ages}}
