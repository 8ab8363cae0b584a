SELECT * FROM {{staged_changes}}
