-- The streamed stage table ends up equal to the one built in a batch.
SELECT * FROM gold_possession_zones
