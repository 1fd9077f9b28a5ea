WITH edges(source_table, source_column, target_table, target_column) AS (
    VALUES
        ('menu', 'recipe_id', 'dinner', 'recipe_id'),
        ('menu', 'app', 'dinner', 'full_menu'),
        ('menu', 'main', 'dinner', 'full_menu'),
        ('menu', 'desert', 'dinner', 'full_menu'),
        ('recipe_prices', 'recipe_id', 'price', 'recipe_id'),
        ('recipe_prices', 'price', 'price', 'price'),
        ('dinner', 'recipe_id', 'dinner_price', 'recipe_id'),
        ('dinner', 'full_menu', 'dinner_price', 'full_menu'),
        ('price', 'price', 'dinner_price', 'price')
),
sizes(target_table, target_rows) AS (
    SELECT 'dinner', count(*) FROM menu
    UNION ALL
    SELECT 'price', count(*) FROM recipe_prices
    UNION ALL
    SELECT 'dinner_price', count(*) FROM menu JOIN recipe_prices USING (recipe_id)
)
SELECT * FROM edges JOIN sizes USING (target_table)
