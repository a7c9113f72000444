WITH $raw
SELECT source_order, signal_strength FROM typed WHERE signal_strength BETWEEN -150 AND 50
