SELECT * FROM nested_ledger
