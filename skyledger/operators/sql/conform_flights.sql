SELECT * FROM v_typed_feed
