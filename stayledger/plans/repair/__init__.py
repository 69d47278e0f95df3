"""Jobs that detect data errors missed by the validation rules and suggest corrections."""
