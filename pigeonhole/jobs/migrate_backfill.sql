FROM ${denormalize} WHERE statement_gen_date > DATE '2025-01-31'
