"""Table access, bronze landing, landing directories and CSV export."""
