"""Column expressions shared by the operators. None of them triggers a shuffle or runs Python on executors."""
