-- Every raw row with a flag for placeholder, empty or '$'-prefixed cells.
SELECT *, (coalesce(order_id = 'Unknown' OR order_id = '' OR starts_with(order_id, '$'), false) OR coalesce(customer_id = 'Unknown' OR customer_id = '' OR starts_with(customer_id, '$'), false) OR coalesce(customer_name = 'Unknown' OR customer_name = '' OR starts_with(customer_name, '$'), false) OR coalesce(product_id = 'Unknown' OR product_id = '' OR starts_with(product_id, '$'), false) OR coalesce(product_name = 'Unknown' OR product_name = '' OR starts_with(product_name, '$'), false) OR coalesce(product_category = 'Unknown' OR product_category = '' OR starts_with(product_category, '$'), false) OR coalesce(payment_type = 'Unknown' OR payment_type = '' OR starts_with(payment_type, '$'), false) OR coalesce(qty = 'Unknown' OR qty = '' OR starts_with(qty, '$'), false) OR coalesce(price = 'Unknown' OR price = '' OR starts_with(price, '$'), false) OR coalesce(datetime = 'Unknown' OR datetime = '' OR starts_with(datetime, '$'), false) OR coalesce(country = 'Unknown' OR country = '' OR starts_with(country, '$'), false) OR coalesce(city = 'Unknown' OR city = '' OR starts_with(city, '$'), false) OR coalesce(ecommerce_website_name = 'Unknown' OR ecommerce_website_name = '' OR starts_with(ecommerce_website_name, '$'), false) OR coalesce(payment_txn_id = 'Unknown' OR payment_txn_id = '' OR starts_with(payment_txn_id, '$'), false) OR coalesce(payment_txn_success = 'Unknown' OR payment_txn_success = '' OR starts_with(payment_txn_success, '$'), false) OR coalesce(failure_reason = 'Unknown' OR failure_reason = '' OR starts_with(failure_reason, '$'), false)) AS dirty FROM order_feed
