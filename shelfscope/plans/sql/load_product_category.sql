-- uses: loadable_batch, stored_catalogue
SELECT asin, token AS category_name FROM batch_token EXCEPT SELECT * FROM category_member
