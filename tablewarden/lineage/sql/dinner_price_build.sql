SELECT recipe_id, app || ' + ' || main || ' + ' || desert AS full_menu, price
FROM menu JOIN recipe_prices USING (recipe_id)
