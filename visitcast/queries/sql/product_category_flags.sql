SELECT
    clientid,
    target_date,
    if(contains(products_array, 'fresh_food'), 1, 0) AS fresh_food,
    if(contains(products_array, 'breakfast'), 1, 0) AS breakfast,
    if(contains(products_array, 'cleaning_&_household'), 1, 0) AS cleaning_and_household,
    if(contains(products_array, 'pet_supplies'), 1, 0) AS pet_supplies
FROM training_rows
