SELECT batch_date, cutoff FROM cutoffs
