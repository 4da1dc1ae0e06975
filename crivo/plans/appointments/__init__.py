"""Medical appointments: cleaning of the clinics' export and no-show analysis."""
