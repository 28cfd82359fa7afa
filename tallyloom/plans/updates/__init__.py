"""Process order updates and late payments that arrive after the initial exports."""
