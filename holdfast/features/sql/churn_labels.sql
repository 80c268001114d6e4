-- uses: variant_labels
SELECT * EXCLUDE (variant_name) FROM variant_labels WHERE variant_name = 'V2C'
