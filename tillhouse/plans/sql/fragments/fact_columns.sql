order_item_id, order_id, customer_id, customer_sk, segment_at_order, product_id, order_date, channel,
quantity::DOUBLE AS quantity, qty_returned, discount_pct::DOUBLE AS discount_pct, unit_price::DOUBLE AS unit_price,
unit_cost::DOUBLE AS unit_cost, montant_brut::DOUBLE AS montant_brut, montant_net::DOUBLE AS montant_net,
montant_retourne::DOUBLE AS montant_retourne, montant_net_de_retours::DOUBLE AS montant_net_de_retours,
cout_total::DOUBLE AS cout_total, marge::DOUBLE AS marge
