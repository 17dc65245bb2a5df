-- Products without a brand.
SELECT * FROM catalog_products WHERE brand IS NULL
